SELECT document_id, feed,
    first_value(document_id) OVER loads AS first_document_id,
    row_number() OVER loads AS load_no,
    (epoch_us(copied_at) - epoch_us(first_value(copied_at) OVER loads)) // 1000000 AS delay_seconds,
    copied_by = first_value(copied_by) OVER loads AS same_user
FROM staged_documents
WHERE json_data IS NOT NULL
WINDOW loads AS (PARTITION BY feed, json_data ORDER BY copied_at, document_id)
QUALIFY load_no > 1
