SELECT * EXCLUDE (usage_rate, defensive_rating) FROM advanced_leaders WHERE place <= 10
