"""Jobs that turn a crawl of documents into training data: cleaning,
de-duplication, scoring, mixing, tokenising, packing and archiving."""
