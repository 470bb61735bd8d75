SELECT feed, id, name, listing_id
FROM listed_entries
WHERE feed IN ('type', 'move') AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY fetched_at DESC, listing_id DESC, entry_pos DESC) = 1
