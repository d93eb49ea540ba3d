"""DataFrame operators: cleansing, dimensional modelling, data quality and sketches.

Operators take column names as parameters and know nothing about the sales schema.
"""
