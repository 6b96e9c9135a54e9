-- Users with key between 5,000,000,000 and 6,000,000,000 inclusive.
SELECT * FROM user_profiles WHERE user_id BETWEEN 5000000000 AND 6000000000
