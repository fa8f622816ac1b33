"""Reusable DataFrame operators: keys, cleaning, imputation, profiling, reshaping, joins,
slowly changing dimensions, checks, statistics and classification."""
