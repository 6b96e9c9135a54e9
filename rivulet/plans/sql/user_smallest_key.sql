-- The user with the smallest key.
SELECT * FROM user_profiles WHERE user_id = (SELECT min(user_id) FROM user_profiles)
