"""Baseline forecasts that need no training, submission ensembles, and backtests.

A *mapping* defines the target of each forecast ``id``: the weight of ``rm_id`` delivered from
``forecast_start_date`` through ``forecast_end_date``.
"""
