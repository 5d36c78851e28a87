"""DataFrame-to-DataFrame operators: cleaning, sentiment, reports, quality, exploration."""
