-- uses: mart_extracts
SELECT unnest(['processed', 'published']) AS folder, extract_name, row_count, header,
       coalesce(total, 0)::DECIMAL(18, 2) AS control_total
FROM mart_extracts
