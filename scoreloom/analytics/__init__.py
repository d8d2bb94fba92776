"""Analytics on typed events: contests, rankings, teams, players, data quality audits and approximate aggregates.

Input events should already be filtered with `filter_complete_events` or `filter_valid_time_events`.
"""
