"""starhouse: a layered CRM/ERP sales warehouse built from Spark DataFrame operators.

Raw source extracts land in a bronze layer, are deduplicated, standardised and
repaired into a silver layer, and are published as a gold star schema (customer
and product dimensions plus a sales fact). Data-quality checks and profiles run
over every layer. All work is expressed with Spark's built-in DataFrame
expressions so Catalyst can prune, push down and plan it.
"""

__version__ = "0.1.0"
