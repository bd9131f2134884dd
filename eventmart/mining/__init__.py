"""Pattern mining on the detail layer: market baskets, browsing paths and linked accounts."""
