-- uses: card_mart
FROM card_mart
