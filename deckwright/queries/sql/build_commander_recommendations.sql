-- uses: commander_mart
FROM commander_mart
