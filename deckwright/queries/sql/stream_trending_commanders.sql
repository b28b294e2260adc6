-- uses: headers
SELECT span_start,
       row_number() OVER (
           PARTITION BY span_start ORDER BY count(*) DESC, commander_name
       )::INT AS place,
       commander_name, count(*) AS num_decks,
       (sum(count(*)) OVER (PARTITION BY span_start))::BIGINT AS span_decks
FROM (
    SELECT commander_name,
           date_trunc('week', make_timestamp(epoch_us(saved_at)))::DATE - unnest([0, 7, 14, 21])
               AS span_start
    FROM headers WHERE commander_name IS NOT NULL AND saved_at IS NOT NULL
)
GROUP BY span_start, commander_name
QUALIFY place <= 10
