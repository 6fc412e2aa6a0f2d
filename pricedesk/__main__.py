from pricedesk.cli import main

main()
