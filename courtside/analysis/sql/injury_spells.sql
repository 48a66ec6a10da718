WITH starts AS (
    SELECT player_id, report_date AS start_date
    FROM daily_statuses
    QUALIFY severity > 1 AND lag(severity, 1, 1) OVER (PARTITION BY player_id ORDER BY report_date) = 1
),
spells AS (
    SELECT s.*, p.team_id,
           (SELECT min(report_date) FROM daily_statuses d
            WHERE d.player_id = s.player_id AND report_date > start_date AND severity = 1) AS end_date
    FROM starts s
    LEFT JOIN players p USING (player_id)
)
SELECT player_id, start_date, end_date, end_date - start_date AS days_out,
       (SELECT arg_max(status, severity) FROM daily_statuses d
        WHERE d.player_id = s.player_id AND report_date >= start_date AND report_date < coalesce(end_date, 'infinity'))
           AS worst_status,
       (SELECT count(*) FROM games
        WHERE s.team_id IN (home_team_id, away_team_id)
          AND game_date >= start_date AND game_date < coalesce(end_date, 'infinity')) AS team_games
FROM spells s
