from crawlweave.cli import main

main()
