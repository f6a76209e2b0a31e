SELECT * FROM season_leaders
