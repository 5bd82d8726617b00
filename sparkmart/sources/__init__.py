"""Input readers, output publishing and scratch storage on the cluster's shared file system."""
