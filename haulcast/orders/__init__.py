"""Purchase orders: the order book, order history and fulfilment metrics."""
