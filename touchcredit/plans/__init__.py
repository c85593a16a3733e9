"""Ready-to-run queries and jobs over a warehouse root folder."""
