-- uses: white_space
SELECT *, lower(trim(source_raw, (FROM white_space))) AS source_norm
FROM channel_map
WHERE trim(source_raw, (FROM white_space)) <> ''
  AND channel_name IS NOT NULL AND channel_group IS NOT NULL AND is_paid IN (0, 1)
