-- Users whose key is one of two example keys or the smallest or largest key.
SELECT * FROM user_profiles
WHERE user_id IN (3884632855, 3562535987)
   OR user_id = (SELECT min(user_id) FROM user_profiles)
   OR user_id = (SELECT max(user_id) FROM user_profiles)
