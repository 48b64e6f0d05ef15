WITH edits AS (
    SELECT *,
           if(op = 'delete', 'deleted', json_array(is_member, gender, city, region)::TEXT) AS state
    FROM member_change
    WHERE member_id IS NOT NULL AND op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY member_id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT *
    FROM edits
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY member_id ORDER BY changed_at)
)
SELECT member_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY member_id ORDER BY changed_at) AS valid_to,
       is_member, gender, city, region, valid_to IS NULL AS is_current
FROM turns
QUALIFY op = 'upsert'
