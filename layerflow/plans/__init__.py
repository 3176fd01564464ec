"""Table definitions, jobs and reports built from the operators.

``layers`` declares the parsed and refined tables as step lists, ``marts`` the
curated aggregates, ``jobs`` runs check-write-check jobs and the full refresh,
and the report modules answer questions over the sources and layers.
"""
