"""Table operators: records, keywords, language, sentiment, changelogs, sketches."""
