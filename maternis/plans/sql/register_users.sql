-- Registrations accepted when their e-mail is unused by an earlier accepted registration.
WITH regs AS (
  SELECT submission_id, user_id, email, submitted_at FROM profile_submissions WHERE kind = 'register'
), owners AS (
  SELECT email, arg_min(submission_id, (submitted_at, submission_id)) AS owner_submission,
         arg_min(user_id, (submitted_at, submission_id)) AS owner_user
  FROM regs WHERE email IS NOT NULL GROUP BY email
)
SELECT r.submission_id, r.user_id, r.email,
       coalesce(o.owner_submission = r.submission_id, false) AS accepted,
       CASE WHEN r.email IS NULL THEN 'missing_email' WHEN o.owner_submission <> r.submission_id THEN 'email_taken' END
         AS reason,
       CASE WHEN o.owner_submission <> r.submission_id THEN o.owner_user END AS conflict_user_id
FROM regs r LEFT JOIN owners o ON o.email = r.email
