-- uses: fresh_commander_mart
FROM fresh_commander_mart
