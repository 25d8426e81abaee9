WITH files AS (
    SELECT *, ends_with(file_name, '.csv') AS is_csv, is_csv AND starts_with(file_name, 'market_tidy_') AS is_batch
    FROM csv_files
)
SELECT
    folder,
    first(file_id ORDER BY modified_at DESC, file_name DESC) FILTER (is_batch) AS batch_file_id,
    first(file_id ORDER BY modified_at DESC, file_name DESC) FILTER (is_csv) AS csv_file_id,
    greatest(count(*) FILTER (is_batch) - 1, 0) AS passed_over,
    coalesce(
        max(file_name) FILTER (is_batch) > first(file_name ORDER BY modified_at DESC, file_name DESC) FILTER (is_batch),
        false
    ) AS name_disagrees
FROM files
GROUP BY folder
