-- Every user, unchanged.
SELECT * FROM user_profiles
