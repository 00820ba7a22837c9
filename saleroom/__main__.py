from saleroom.cli import main

main()
