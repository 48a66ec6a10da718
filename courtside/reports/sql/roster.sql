SELECT player_id, player, position, team FROM team_members
