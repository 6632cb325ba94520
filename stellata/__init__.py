"""stellata: star schemas from statistical extracts and questionnaires, on Spark.

Subpackages:
- ``functions``: column expressions (trimming, case folding, defaults, splitting).
- ``operators``: keys, lookups, dimensions, cleansing, fact builds, audits.
- ``sources``: declared extract schemas, landing readers, warehouse layers.
- ``plans``: the subject pipelines and runnable jobs.
- ``streaming``: continuous ingestion of questionnaire submissions.
"""
