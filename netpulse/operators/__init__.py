"""DataFrame operators: cleaning, KPIs, quality, star schema, versions, layout."""
