-- One signing row per (phone, token) from our e-signature log.
WITH s AS (SELECT *, row_number() OVER (PARTITION BY lead_phone_number, lead_unique_token
      ORDER BY signed_at DESC, application_id DESC, (status = 'signed') DESC, state_info DESC NULLS LAST, lead_client_code DESC NULLS LAST) AS rn FROM esignatures WHERE status IN ('signed', 'expired'))
SELECT lead_phone_number, lead_unique_token, application_id, status, signed_at,
  TRY_STRPTIME(CASE WHEN json_valid(state_info) THEN json_extract_string(state_info, '$.state_track[0].at') END, '%Y-%m-%d %H:%M:%S') AS onboarded_at
FROM s WHERE rn = 1
