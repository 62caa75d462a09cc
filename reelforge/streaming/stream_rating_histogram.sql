{{rating_histogram}}
