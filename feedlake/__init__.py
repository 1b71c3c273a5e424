"""feedlake: Spark jobs that land paged catalog feeds and serve catalog searches.

Two catalogs are covered: public youth-support policies and bank deposit and
saving products.  Raw feed pages are landed idempotently by content hash, turned
into current-state, overwrite-in-place and type-2 history tables, and searched
by eligibility, facets, fuzzy text and interest rate.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions.
"""

__all__ = ["session", "tables"]
