-- uses: documents
SELECT oracle_id, name, doc ->> 'mana_cost' AS mana_cost, doc ->> 'type_line' AS type_line,
       doc ->> 'oracle_text' AS oracle_text, doc ->> 'rarity' AS rarity,
       (doc ->> 'edhrec_rank')::BIGINT AS edhrec_rank, exported_at, line_id
FROM documents
QUALIFY eligible
    AND row_number() OVER (PARTITION BY oracle_id ORDER BY exported_at DESC, line_id DESC) = 1
