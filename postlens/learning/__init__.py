"""Machine learning jobs over the posts: sentiment weights, topic classifiers, themes, clusters and word graphs."""
