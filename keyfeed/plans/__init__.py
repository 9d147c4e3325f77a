"""Named jobs: each takes (spark, root) and returns a DataFrame over the feed tables under root."""
