"""Datasets and queries, each a function of (spark, base folder of raw tables).

``silver`` and ``gold`` hold the layered datasets, ``panel`` the canonical
country key and the country-year panel, ``analysis`` and ``checks`` the
analyses, reconciliations and monitoring, ``governance`` the per-caller
views, ``ingest``, ``quality`` and ``streams`` the landing, quality and
streaming entry points, and ``refresh`` the whole job.
"""
