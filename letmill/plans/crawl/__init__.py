"""Jobs that analyse the crawl logs: requests, responses, pagination, early stops and health."""
