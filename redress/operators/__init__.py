"""DataFrame -> DataFrame steps. Nothing here triggers a Spark action unless documented."""
