-- Nearest located obstetric facility (great-circle km) of each located facility without obstetric beds.
WITH rows AS (
  SELECT row_id, cnes, CAST(co_latitude AS DOUBLE) AS lat, CAST(co_longitude AS DOUBLE) AS lon, qt_leito_obs,
         CAST(regexp_extract(source_file, '^CNES_([A-Z]{2})_([A-Za-z]{2})_([0-9]{4})_([0-9]{2})[.]parquet$', 3) AS SMALLINT) AS ano,
         CAST(regexp_extract(source_file, '^CNES_([A-Z]{2})_([A-Za-z]{2})_([0-9]{4})_([0-9]{2})[.]parquet$', 4) AS SMALLINT) AS mes,
         CASE WHEN json_valid(dado_raw) THEN json_extract_string(dado_raw, '$.TP_UNID') END AS unit
  FROM facilities
  WHERE regexp_matches(source_file, '^CNES_([A-Z]{2})_([A-Za-z]{2})_([0-9]{4})_([0-9]{2})[.]parquet$') AND cnes IS NOT NULL
), latest AS (
  SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY cnes ORDER BY ano DESC, mes DESC, row_id DESC) = 1
), located AS (
  SELECT cnes, lat, lon, coalesce(unit IN ('05', '07', '15', '61') AND qt_leito_obs > 0, false) AS obstetric
  FROM latest WHERE lat IS NOT NULL AND lon IS NOT NULL
), pairs AS (
  SELECT a.cnes, b.cnes AS nearest_cnes,
         2 * 6371.0 * asin(sqrt(least(1.0, sin(radians(b.lat - a.lat) / 2) ^ 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) AS distance_km
  FROM located a, located b WHERE NOT a.obstetric AND b.obstetric
)
SELECT cnes, arg_min(nearest_cnes, (distance_km, nearest_cnes)) AS nearest_cnes, min(distance_km) AS distance_km
FROM pairs GROUP BY cnes
