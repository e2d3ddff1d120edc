-- Classification request of each check-in from its owner's current profile and location, with defaults.
WITH profiles AS ({{merge_profiles}}), locations AS ({{resolve_user_locations}})
SELECT c.checkin_id, c.pregnancy_id, p.user_id, CAST(c.current_weight AS DOUBLE) AS nu_peso,
       CASE WHEN pr.height IS NULL OR pr.height = 0 THEN 1.6 ELSE CAST(pr.height AS DOUBLE) END AS nu_altura,
       CASE WHEN pr.height IS NULL OR pr.height = 0 OR pr.pre_gestational_weight IS NULL OR pr.pre_gestational_weight = 0
            THEN 0.0 ELSE CAST(pr.pre_gestational_weight AS DOUBLE) / (CAST(pr.height AS DOUBLE) * CAST(pr.height AS DOUBLE))
       END AS nu_imc_pre_gestacional,
       CAST(pr.race_color AS INTEGER) AS raca_cor, CAST(pr.education_level AS INTEGER) AS escolaridade,
       CASE WHEN l.status = 'found' AND l.ibge_code IS NOT NULL THEN l.ibge_code ELSE '0000000' END AS cod_municipio,
       CAST(coalesce(c.anti_hiv_flag, 0) AS INTEGER) AS flag_anti_hiv
FROM checkins c
JOIN pregnancies p ON p.pregnancy_id = c.pregnancy_id
JOIN profiles pr ON pr.user_id = p.user_id
LEFT JOIN locations l ON l.user_id = p.user_id
