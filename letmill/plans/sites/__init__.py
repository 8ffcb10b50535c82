"""End-to-end pipelines from stored responses to published listings, for every site layout."""
