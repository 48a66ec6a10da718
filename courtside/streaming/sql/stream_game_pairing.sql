SELECT * FROM paired_games
