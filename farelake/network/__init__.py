"""Graph analytics on zones connected by trips: PageRank, shortest paths and community detection."""
