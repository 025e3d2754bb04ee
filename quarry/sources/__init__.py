"""Reading the posting feed, the survey, delimited text and catalog tables."""
