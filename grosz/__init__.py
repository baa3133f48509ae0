"""grosz: Spark jobs for a household expense ledger.

Load and validate the ledger's tables (:mod:`grosz.sources`), report on them
(:mod:`grosz.plans.reports`), audit their quality (:mod:`grosz.plans.quality`),
search descriptions (:mod:`grosz.plans.search`), keep partitioned, clustered
and snapshot copies (:mod:`grosz.plans.tables`), and keep totals current from
streams (:mod:`grosz.streaming`).  :mod:`grosz.jobs` runs each query by name.
"""
