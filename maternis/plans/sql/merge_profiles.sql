-- Current profile per registered user: the accepted registration, then later non-NULL update fields in time order.
WITH decided AS (
{{register_users}}
), base AS (
  SELECT p.* FROM profile_submissions p JOIN decided d ON d.submission_id = p.submission_id AND d.accepted
  QUALIFY row_number() OVER (PARTITION BY p.user_id ORDER BY p.submitted_at, p.submission_id) = 1
), latest AS (
  SELECT user_id,
         arg_max(name, (submitted_at, submission_id)) FILTER (WHERE name IS NOT NULL) AS name,
         arg_max(email, (submitted_at, submission_id)) FILTER (WHERE email IS NOT NULL) AS email,
         arg_max(phone, (submitted_at, submission_id)) FILTER (WHERE phone IS NOT NULL) AS phone,
         arg_max(height, (submitted_at, submission_id)) FILTER (WHERE height IS NOT NULL) AS height,
         arg_max(pre_gestational_weight, (submitted_at, submission_id)) FILTER (WHERE pre_gestational_weight IS NOT NULL) AS pre_gestational_weight,
         arg_max(previous_pregnancies, (submitted_at, submission_id)) FILTER (WHERE previous_pregnancies IS NOT NULL) AS previous_pregnancies,
         arg_max(education_level, (submitted_at, submission_id)) FILTER (WHERE education_level IS NOT NULL) AS education_level,
         arg_max(race_color, (submitted_at, submission_id)) FILTER (WHERE race_color IS NOT NULL) AS race_color,
         arg_max(zip_code, (submitted_at, submission_id)) FILTER (WHERE zip_code IS NOT NULL) AS zip_code,
         arg_max(had_previous_complication, (submitted_at, submission_id)) FILTER (WHERE had_previous_complication IS NOT NULL) AS had_previous_complication,
         arg_max(birth_date, (submitted_at, submission_id)) FILTER (WHERE birth_date IS NOT NULL) AS birth_date,
         max(submitted_at) AS last_update
  FROM profile_submissions WHERE kind = 'update' AND user_id IN (SELECT user_id FROM base) GROUP BY user_id
)
SELECT b.user_id, coalesce(l.name, b.name) AS name, coalesce(l.email, b.email) AS email, coalesce(l.phone, b.phone) AS phone, coalesce(l.height, b.height) AS height, coalesce(l.pre_gestational_weight, b.pre_gestational_weight) AS pre_gestational_weight, coalesce(l.previous_pregnancies, b.previous_pregnancies) AS previous_pregnancies, coalesce(l.education_level, b.education_level) AS education_level, coalesce(l.race_color, b.race_color) AS race_color, coalesce(l.zip_code, b.zip_code) AS zip_code, coalesce(l.had_previous_complication, b.had_previous_complication) AS had_previous_complication, coalesce(l.birth_date, b.birth_date) AS birth_date, coalesce(l.last_update, b.submitted_at) AS updated_at
FROM base b LEFT JOIN latest l ON l.user_id = b.user_id
