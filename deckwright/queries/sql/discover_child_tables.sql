-- uses: sections
SELECT field, section, 'commanders__' || field || '__' || s.header AS child_table,
       s.header = t.header AS is_read, count(*) AS responses,
       sum(coalesce(len(items), 0))::BIGINT AS entries,
       min(requested_at) AS first_seen, max(requested_at) AS last_seen
FROM sections s JOIN list_types t USING (field)
GROUP BY ALL
