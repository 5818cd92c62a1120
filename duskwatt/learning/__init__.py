"""Models for imputing missing inventory values and forecasting the rental fleet.

Each is fitted with grouped counts, so training takes one pass over the data and the model is a table.
"""
