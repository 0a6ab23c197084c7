WITH {facts}
SELECT code, region FROM lookup
