SELECT * FROM season_totals
