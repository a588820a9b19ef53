"""Extract the game list and raw feeds from a saved crawl."""
