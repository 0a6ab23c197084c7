SELECT code, region, notes FROM committees
