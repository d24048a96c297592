"""admitlake: Spark jobs over self-reported graduate admission results.

Listing pages are parsed into raw records, names are standardised against
vocabularies, records are typed into a keyed store that grows incrementally,
and admission statistics are computed over the store, all as DataFrame
transformations that run unchanged from a laptop to a large cluster.
"""

__version__ = "0.1.0"
