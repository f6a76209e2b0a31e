SELECT * FROM season_curves
