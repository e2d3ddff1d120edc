-- Location of each registered user from the digits of their ZIP code.
WITH users AS (
  SELECT user_id, regexp_replace(zip_code, '[^0-9]', '', 'g') AS zip_digits FROM ({{merge_profiles}})
)
SELECT u.user_id, u.zip_digits,
       CASE WHEN u.zip_digits IS NULL OR length(u.zip_digits) <> 8 THEN 'malformed'
            WHEN z.zip_code IS NULL THEN 'unknown' ELSE 'found' END AS status,
       CASE WHEN length(u.zip_digits) = 8 THEN z.city END AS city, CASE WHEN length(u.zip_digits) = 8 THEN z.uf END AS uf,
       CASE WHEN length(u.zip_digits) = 8 THEN z.ibge_code END AS ibge_code
FROM users u LEFT JOIN zip_directory z ON z.zip_code = u.zip_digits
