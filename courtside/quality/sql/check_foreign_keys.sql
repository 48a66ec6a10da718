WITH links(table_name, row_id, column_name, parent_table, missing_id) AS (
    SELECT 'players', player_id, 'team_id', 'teams', team_id FROM players
    UNION ALL SELECT 'games', game_id, 'home_team_id', 'teams', home_team_id FROM games
    UNION ALL SELECT 'games', game_id, 'away_team_id', 'teams', away_team_id FROM games
    UNION ALL SELECT 'player_game_stats', stat_id, 'game_id', 'games', game_id FROM player_game_stats
    UNION ALL SELECT 'player_game_stats', stat_id, 'player_id', 'players', player_id FROM player_game_stats
    UNION ALL SELECT 'injuries', injury_id, 'player_id', 'players', player_id FROM injuries
    UNION ALL SELECT 'advanced_player_metrics', metric_id, 'player_id', 'players', player_id
              FROM advanced_player_metrics
),
parents(parent_table, missing_id) AS (
    SELECT 'teams', team_id FROM teams
    UNION ALL SELECT 'games', game_id FROM games
    UNION ALL SELECT 'players', player_id FROM players
)
SELECT * FROM links ANTI JOIN parents USING (parent_table, missing_id) WHERE missing_id IS NOT NULL
