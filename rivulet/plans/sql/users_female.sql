-- Users whose gender is exactly 'female'.
SELECT * FROM user_profiles WHERE gender = 'female'
