-- uses: key_card_overlaps
SELECT id AS commander_oracle_id,
       row_number() OVER (PARTITION BY id ORDER BY similarity DESC, other_id)::INT AS place,
       other_id AS similar_oracle_id, shared_cards, similarity
FROM (
    SELECT *, shared_cards / (size + other_size - shared_cards) AS similarity FROM key_card_overlaps
)
QUALIFY place <= 5
