"""Player graph analysis: connected components, community detection and crawl reachability."""
