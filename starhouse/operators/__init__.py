"""Reusable DataFrame operators: cleansing, versions, numbering, joins, profiles and checks."""
