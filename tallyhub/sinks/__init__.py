"""Writers for the table store, download files, ZIP bundles and the Spark catalog."""
