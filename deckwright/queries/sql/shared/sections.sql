-- uses: responses
SELECT response_id, requested_at, field, member.key AS section, member.value AS items,
       replace(lower(member.key), ' ', '_') AS header
FROM (
    SELECT *, unnest(map_entries(body::JSON::MAP(VARCHAR, JSON[]))) AS member
    FROM responses JOIN list_types ON lookup = 'get_' || field
    WHERE good
)
