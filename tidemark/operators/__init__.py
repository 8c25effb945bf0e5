"""Analytics over topics and ledgers, each a plain DataFrame function."""
